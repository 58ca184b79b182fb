"""Readers of landed payload tables and the code that extracts records from them."""

import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Serialize a module's functions by value into Python tasks.

    Extraction functions run inside ``mapInPandas`` on executors, which need
    not have this package installed; pickling by value sends the code with
    the task instead of a module reference.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def small_frames(rows: Iterable[tuple], columns: list[str], size: int = 500) -> Iterator[pd.DataFrame]:
    """``rows`` as data frames of at most ``size`` rows, made one at a time.

    A batch of pages can hold hundreds of thousands of rows; a task keeps only
    those of the frame it is about to hand over.
    """
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pd.DataFrame(part, columns=columns)


ship_with_tasks(__name__)
