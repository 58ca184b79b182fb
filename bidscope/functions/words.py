"""Word lists and fixed labels the listing rules depend on.

These values decide classification results, so they are kept verbatim, in the
order the rules were written, and passed to operators as default parameters.
"""

# Substrings (lower-case) that mark a lot item as clothing, shoes or bags.
APPAREL_WORDS = [
    "jacket", "jumper", "coat", "parka", "hoodie", "hood", "sweatshirt", "shirt",
    "tshirt", "tee", "pants", "jeans", "denim", "skirt", "dress", "shoes", "shoe",
    "slingback", "mary jane", "loafer", "mule", "ballet", "sneaker", "sneakers",
    "loafer", "loafers", "slipper", "sandals", "boot", "boots", "bag", "cap", "hat",
    "rashguard", "reshguard", "neoprene", "outer", "sportswear", "apparel",
    "footwear", "의류", "신발", "구두", "운동화", "슬링백", "메리제인", "로퍼",
    "발레리나", "샌들", "자켓", "재킷", "코트", "후드", "티셔츠", "바지", "치마",
    "가방", "래쉬가드",
]

# Substrings (lower-case) that mark a lot item as an alcoholic drink for price lookup.
LIQUOR_WORDS = [
    "wine", "whisky", "whiskey", "vodka", "rum", "gin", "beer", "brandy", "liqueur",
    "liquor", "champagne", "sparkling", "tequila", "cognac", "포도주", "와인", "주류",
    "양주", "위스키", "맥주", "보드카", "럼", "진", "브랜디", "샴페인", "데킬라", "코냑",
]

# Spelling fixes applied, in this order, to apparel lookup keys.
APPAREL_QUERY_FIXES = [
    ("reshguard", "rashguard"),
    ("rash guard", "rashguard"),
    ("tee shirt", "tshirt"),
]

# Tokens ignored when scoring an offer title against a search query.
MATCH_STOP_WORDS = [
    "alc", "kg", "bag", "box", "set", "the", "and", "with", "red", "white",
    "sparkling", "주식회사", "용량",
]

# Regulated-goods labels, their trigger words (lower-case substrings) and caution notes.
REGULATORY_LIQUOR_WORDS = [
    "wine", "whisky", "whiskey", "vodka", "rum", "gin", "beer", "brandy", "liqueur",
    "liquor", "포도주", "와인", "주류", "양주", "위스키", "맥주", "보드카",
]
REGULATORY_TOBACCO_WORDS = ["cigarette", "cigar", "tobacco", "담배", "엽연초"]
REGULATORY_MEDICINE_WORDS = [
    "medicine", "drug", "pharma", "pharmaceutical", "medic", "의약품", "의약외품", "약품",
]
REGULATORY_RULES = [
    ("주류", REGULATORY_LIQUOR_WORDS, None),
    ("담배", REGULATORY_TOBACCO_WORDS, "담배 품목: 인수·판매·유통 자격/인허가 확인 필요"),
    ("의약품", REGULATORY_MEDICINE_WORDS, "의약품/유사의약품: 자격·통관·유통 제한 여부 확인 필요"),
]

# Notice types: first rule whose any word is a substring of title + summary wins.
NOTICE_TYPE_RULES = [
    ("수의계약", ["수의계약"]),
    ("매각결과", ["매각결과", "낙찰결과"]),
    ("재공고", ["재공고", "재입찰"]),
    ("유찰", ["유찰"]),
    ("공매공고", ["공매", "매각", "입찰", "불용품"]),
]
NOTICE_TYPE_DEFAULT = "기타공고"

# Movable-goods search presets and the parent category each one stands for.
MOVABLE_PRESET_LABELS = [
    ("ocl", "자동차/운송장비"),
    ("machine", "물품(기계)"),
    ("other", "물품(기타)"),
]

# Market providers by lookup route, with the source code each quote kind carries.
PROVIDER_SOURCE = [("general", "danawa"), ("apparel", "musinsa"), ("liquor", "vivino")]

# Workbook header labels: the two required ones and the optional ones.
HEADER_NAME = "품명"
HEADER_TOTAL = "공매예정가격(원)"
HEADER_SPEC = "규격"
HEADER_HS = "HS부호명"
HEADER_QTY = "가격산출수량"
HEADER_UNIT = "수량단위"
HEADER_AUCTION_NO = "공매번호"
HEADER_ITEM_NO = "란번호"

# Liquor search page used as the link of liquor quotes and manual-review statuses.
LIQUOR_SEARCH_URL = "https://www.vivino.com/search/wines?q="
