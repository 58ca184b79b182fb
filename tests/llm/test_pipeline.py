"""The stages from raw documents to packed sequences that must not multiply or lose rows."""

import collections

import corpus_pipeline


def test_repeated_rows_become_one(spark):
    first, passage, other = (" ".join(f"{name}{i}" for i in range(60)) for name in "apo")
    rows = ([(1, first + " " + passage)] * 3 + [(2, passage + " " + other)] * 4 + [(3, first + " " + passage)]
            + [(2, "another text under the same id"), (4, ""), (4, ""), (5, ""), (None, "no id")])
    docs = spark.createDataFrame([(i, t, "en", len(t)) for i, t in rows], "doc_id long, text string, lang string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == collections.Counter(
        [(1, rows[0][1]), (2, rows[3][1]), (2, "another text under the same id"), (4, ""), (5, ""), (None, "no id")])

    cut = corpus_pipeline.cut_repeats(spark, docs, "")
    assert cut.columns == docs.columns
    expected = [(i, other if t.startswith(passage) else "" if i == 3 else t) for i, t in rows]
    assert collections.Counter((r.doc_id, r.text) for r in cut.collect()) == collections.Counter(expected)
    assert cut.where("n_chars <> length(text) or lang <> 'en'").count() == 0
