"""Listing data model: feeds, per-kind field lists, and the fixed code tables.

A *feed* is one (deal, kind) pair: deal is ``sell`` or ``rent`` and kind is
``apartment``, ``house``, ``office`` or ``land``.  Every listing carries the 43
shared fields plus the fields of its own kind.  The code tables below are the
labels the listing source uses; they must stay exactly as written because the
warehouse joins on them by text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

DEALS = ("sell", "rent")
KINDS = ("apartment", "house", "office", "land")
FEEDS = tuple((d, k) for d in DEALS for k in KINDS)

# Request / ad type letter of each deal ('s' sell, 'u' rent).
DEAL_LETTER = {"sell": "s", "rent": "u"}

# Listing category code of each kind.
KIND_CATEGORY = {"apartment": 1010, "house": 1020, "office": 1030, "land": 1040}
CATEGORY_KIND = {v: k for k, v in KIND_CATEGORY.items()}

# Deal dimension: type letter -> (type_key, type_name).
DEAL_TYPES = {"s": (1, "Mua bán"), "u": (2, "Thuê")}

# Subtype code column of each kind.
SUBTYPE_COLUMN = {
    "apartment": "apartment_type",
    "house": "house_type",
    "office": "commercial_type",
    "land": "land_type",
}

# Property subtype labels, per kind, by subtype code.
SUBTYPE_LABELS = {
    "apartment": {
        1: "Chung cư",
        2: "Căn hộ dịch vụ, mini",
        3: "Duplex",
        4: "Penthouse",
        5: "Tập thể, cư xá",
        6: "Officetel",
    },
    "house": {
        1: "Nhà mặt phố, mặt tiền",
        2: "Nhà biệt thự",
        3: "Nhà ngõ, hẻm",
        4: "Nhà phố liền kề",
    },
    "office": {
        1: "Shophouse",
        2: "Officetel",
        3: "Văn phòng",
        4: "Mặt bằng kinh doanh",
    },
    "land": {
        1: "Đất thổ cư",
        2: "Đất nền dự án",
        3: "Đất công nghiệp",
        4: "Đất nông nghiệp",
    },
}

# Floor for watermarks of empty feeds and stores.
FLOOR_TEXT = "1900-01-01 00:00:00"
FLOOR_DAY = "1900-01-01"

# Wall-clock offset of the listing market (UTC+7) in hours.
MARKET_UTC_OFFSET_HOURS = 7

# Field types: "long", "int", "double", "string", "bool".
SHARED_FIELDS: tuple[tuple[str, str], ...] = (
    ("ad_id", "long"),
    ("list_id", "long"),
    ("account_id", "long"),
    ("category", "int"),
    ("region", "int"),
    ("area", "int"),
    ("ward", "int"),
    ("region_v2", "int"),
    ("area_v2", "int"),
    ("number_of_images", "int"),
    ("contain_videos", "int"),
    ("property_legal_document", "int"),
    ("direction", "int"),
    ("list_time", "long"),
    ("orig_list_time", "long"),
    ("price", "double"),
    ("size", "double"),
    ("price_million_per_m2", "double"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("date", "string"),
    ("type", "string"),
    ("state", "string"),
    ("subject", "string"),
    ("body", "string"),
    ("account_oid", "string"),
    ("account_name", "string"),
    ("category_name", "string"),
    ("region_name", "string"),
    ("area_name", "string"),
    ("ward_name", "string"),
    ("price_string", "string"),
    ("image", "string"),
    ("webp_image", "string"),
    ("avatar", "string"),
    ("location", "string"),
    ("shop_alias", "string"),
    ("company_ad", "bool"),
    ("phone_hidden", "bool"),
    ("owner", "bool"),
    ("zero_deposit", "bool"),
    ("has_video", "bool"),
    ("special_display", "bool"),
)

KIND_FIELDS: dict[str, tuple[tuple[str, str], ...]] = {
    "apartment": (
        ("apartment_type", "int"),
        ("projectid", "int"),
        ("rooms", "int"),
        ("toilets", "int"),
        ("property_status", "int"),
        ("floornumber", "int"),
        ("apartment_feature", "int"),
        ("balconydirection", "int"),
        ("furnishing_sell", "int"),
        ("project_oid", "string"),
        ("block", "string"),
        ("address", "string"),
    ),
    "house": (
        ("house_type", "int"),
        ("rooms", "int"),
        ("toilets", "int"),
        ("floors", "int"),
        ("furnishing_sell", "int"),
        ("condition_ad", "int"),
        ("living_size", "double"),
        ("length", "double"),
        ("width", "double"),
        ("address", "string"),
        ("detail_address", "string"),
        ("street_id", "string"),
        ("street_name", "string"),
        ("street_number", "string"),
        ("location_id", "string"),
        ("company_logo", "string"),
    ),
    "office": (
        ("commercial_type", "int"),
        ("furnishing_sell", "int"),
        ("streetnumber_display", "int"),
        ("address", "string"),
        ("block", "string"),
        ("label_campaigns", "string"),
    ),
    "land": (
        ("land_type", "int"),
        ("length", "double"),
        ("width", "double"),
        ("ad_labels", "string"),
    ),
}

# Number fields whose text must parse as a number, or the document is rejected.
NUMBER_FIELDS = (
    "list_time",
    "orig_list_time",
    "price",
    "size",
    "price_million_per_m2",
    "longitude",
    "latitude",
    "length",
    "width",
    "living_size",
)

# Code fields that must be present for a document to be cleaned.
KEY_FIELDS = ("ward", "area", "category", "region")

# Code field -> paired name field, and the lookup table that resolves it.
CODE_NAME_FIELDS = (
    ("ward", "ward_name"),
    ("area", "area_name"),
    ("region", "region_name"),
    ("category", "category_name"),
)
LOOKUP_TABLES = {
    "ward": "ward_info",
    "area": "area_info",
    "region": "region_info",
    "category": "category_info",
}


def kind_fields(kind: str) -> tuple[tuple[str, str], ...]:
    """All declared fields of a kind, shared first, in clean-store order."""
    return SHARED_FIELDS + KIND_FIELDS[kind]


def all_fields() -> tuple[tuple[str, str], ...]:
    """Union of every kind's fields, each name once, first declaration wins."""
    seen: dict[str, str] = {}
    for kind in KINDS:
        for name, typ in kind_fields(kind):
            seen.setdefault(name, typ)
    return tuple(seen.items())


@dataclass(frozen=True)
class KindSpec:
    """How one kind is cleaned.

    ``mode_columns`` are filled with the feed's most frequent value before
    rejection; ``category_lookup`` replaces ``category_name`` from the category
    lookup (and rejects unknown categories).
    """

    kind: str
    mode_columns: tuple[str, ...] = ()
    category_lookup: bool = False
    fields: tuple[tuple[str, str], ...] = field(default=())

    @property
    def columns(self) -> tuple[tuple[str, str], ...]:
        return self.fields or kind_fields(self.kind)


KIND_SPECS = {
    "apartment": KindSpec("apartment"),
    "house": KindSpec("house", mode_columns=("furnishing_sell", "house_type"), category_lookup=True),
    "office": KindSpec("office", mode_columns=("furnishing_sell",)),
    "land": KindSpec("land"),
}

# Column order of the stacked clean store.
CLEAN_STORE_COLUMNS: tuple[tuple[str, str], ...] = (
    (("deal", "string"), ("kind", "string")) + all_fields()
)
