"""Explicit schemas for the input tables, used to avoid schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_WHOLE = LongType()
_NUMBER = DoubleType()
_TRUTH = BooleanType()


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


REVIEWS = _build_schema(
    parent_asin=_TEXT,
    asin=_TEXT,
    user_id=_TEXT,
    timestamp=_WHOLE,
    rating=_NUMBER,
    title=_TEXT,
    text=_TEXT,
    images=ArrayType(
        _build_schema(
            small_image_url=_TEXT, medium_image_url=_TEXT, large_image_url=_TEXT
        )
    ),
    helpful_vote=_WHOLE,
    verified_purchase=_TRUTH,
)

# details is a map because its keys are free text and may differ only in case.
PAGES = _build_schema(
    parent_asin=_TEXT,
    main_category=_TEXT,
    title=_TEXT,
    average_rating=_NUMBER,
    rating_number=_WHOLE,
    features=ArrayType(_TEXT),
    description=ArrayType(_TEXT),
    price=_NUMBER,
    images=ArrayType(
        _build_schema(thumb=_TEXT, large=_TEXT, variant=_TEXT, hi_res=_TEXT)
    ),
    videos=ArrayType(_build_schema(title=_TEXT, url=_TEXT)),
    store=_TEXT,
    categories=ArrayType(_TEXT),
    details=MapType(_TEXT, _TEXT),
    bought_together=ArrayType(_TEXT),
)

FEED = StructType(
    [*_build_schema(delivery_id=_WHOLE, received_at=TimestampNTZType()), *REVIEWS]
)

DUMP_LINES = _build_schema(line_id=_WHOLE, file_name=_TEXT, line=_TEXT)

LEXICON = _build_schema(token=_TEXT, valence=_NUMBER, boost=_NUMBER, negates=_TRUTH)

# kind is 'emoticon', 'emoji' or 'idiom'.
EXTRAS = _build_schema(entry=_TEXT, kind=_TEXT, valence=_NUMBER, boost=_NUMBER)

INFORMAL_REVIEWS = StructType([*_build_schema(post_id=_WHOLE), *REVIEWS])
