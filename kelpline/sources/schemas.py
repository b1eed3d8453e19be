"""Explicit schemas for the raw tables, so jobs avoid the file scan that schema inference requires."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_OBSERVATION_TYPES = {
    "site": StringType(),
    "latitude": DoubleType(),
    "longitude": DoubleType(),
    "survey_year": LongType(),
    "survey_date": StringType(),
    "depth_ft": DoubleType(),
    "transect": LongType(),
    "classcode": StringType(),
    "amount": LongType(),
    "stipes": LongType(),
    "distance": DoubleType(),
}

OBSERVATION_COLUMNS = tuple(_OBSERVATION_TYPES)
MEASURE_COLUMNS = ("amount", "stipes", "distance")

OBSERVATIONS = _schema(**_OBSERVATION_TYPES)
TEXT_OBSERVATIONS = _schema(
    **(_OBSERVATION_TYPES | dict.fromkeys(MEASURE_COLUMNS, StringType()))
)
INVERTEBRATES = _schema(
    **{
        name: _OBSERVATION_TYPES[name]
        for name in _OBSERVATION_TYPES
        if name != "stipes"
    },
    state=StringType()
)
FISH = StructType(
    [*INVERTEBRATES[:8], StructField("size_cm", LongType()), *INVERTEBRATES[8:]]
)
UPDATES = _schema(
    row_id=LongType(),
    batch_id=LongType(),
    received_at=TimestampNTZType(),
    state=StringType(),
    **_OBSERVATION_TYPES
)
UPLOADS = _schema(
    upload_id=LongType(),
    uploaded_at=TimestampNTZType(),
    state=StringType(),
    file_name=StringType(),
    content=StringType(),
)
SPECIES_LIST = _schema(classcode=StringType(), first_year=LongType())

# Schema of Spark's binaryFile source. Streaming reads must specify it explicitly.
BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"
