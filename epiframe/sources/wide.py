"""The raw wide extract: one row per location and day, one column per indicator.

The columns are those of the file: names come from the Parquet footer or the
CSV header, never from their position. Known columns get their declared type,
columns that nobody declared are kept as they are, and no pass over the data
infers anything. Text columns other than the key get the missing-value tokens
mapped to NULL, and NaN doubles become NULL, so later stages see one kind of
missing value.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.defaults import NULL_TOKENS
from epiframe.functions.numeric import coerce_numeric, nan_to_null
from epiframe.functions.text import null_tokens_to_null

log = logging.getLogger(__name__)

_TEXT_MEASURES = {"new_tested", "current_intensive_care_patients", "country_name", "notes"}

# Column order of the delivered extract: four id columns, the indicators,
# then two free-text columns.
WIDE_COLUMN_NAMES = (
    "location_key", "date", "latitude", "longitude",
    "new_confirmed", "new_deceased", "new_recovered", "new_tested",
    "cumulative_confirmed", "cumulative_deceased", "cumulative_recovered", "cumulative_tested",
    "cumulative_confirmed_male", "cumulative_confirmed_female",
    "cumulative_deceased_male", "cumulative_deceased_female",
    "new_persons_vaccinated", "cumulative_persons_vaccinated",
    "new_persons_fully_vaccinated", "cumulative_persons_fully_vaccinated",
    "new_vaccine_doses_administered", "cumulative_vaccine_doses_administered",
    "population", "population_male", "population_female", "population_rural",
    "population_urban", "population_density", "current_hospitalized_patients",
    "current_intensive_care_patients", "stringency_index", "average_temperature_celsius",
    "relative_humidity", "mobility_workplaces", "country_name", "notes",
)


def _wide_type(name: str) -> T.DataType:
    if name in ("location_key", "date") or name in _TEXT_MEASURES:
        return T.StringType()
    return T.DoubleType()


WIDE_SCHEMA = T.StructType([T.StructField(n, _wide_type(n), True) for n in WIDE_COLUMN_NAMES])


def clean_wide(df: DataFrame, key_column: str = "location_key", tokens=NULL_TOKENS) -> DataFrame:
    """Null tokens to NULL in text columns except the key; NaN doubles to NULL.

    One projection, so the plan stays flat however wide the extract is.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType) and field.name != key_column:
            c = null_tokens_to_null(c, tokens)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_options(reader, fmt: str, multi_line: bool = True):
    """Options for the files of an extract, for a batch or a stream reader.

    All files must agree on their columns by name: Parquet schemas are merged,
    and a CSV file whose header differs from the others' fails the read. With
    `multi_line` a CSV text may hold line breaks, but each file is then read by
    one task; deliver a large extract as many files, or switch it off.
    """
    if fmt == "csv":
        return (reader.format("csv").option("header", "true").option("escape", '"')
                .option("enforceSchema", "false").option("multiLine", str(multi_line).lower())
                .option("mode", "FAILFAST"))
    return reader.format(fmt).option("mergeSchema", "true")


def typed_wide(raw: DataFrame, schema: T.StructType = WIDE_SCHEMA, tokens=NULL_TOKENS) -> DataFrame:
    """Declared columns that `raw` has, in declared order and type, then its
    other columns; missing values cleaned. Text that is no number becomes NULL
    in a declared numeric column."""
    found = {f.name: f.dataType for f in raw.schema.fields}
    names = [f.name for f in schema.fields if f.name in found]
    df = clean_wide(raw.select(*[f"`{n}`" for n in names + [n for n in found if n not in names]]), tokens=tokens)
    cols = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if name in names and schema[name].dataType != found[name]:
            to = schema[name].dataType
            c = c.cast(to) if isinstance(to, T.StringType) else coerce_numeric(c, found[name]).cast(to)
        cols.append(c.alias(name))
    return df.select(*cols)


def read_wide(spark: SparkSession, path: str, fmt: str = "parquet",
              schema: T.StructType = WIDE_SCHEMA, observation: Observation | None = None,
              tokens=NULL_TOKENS, multi_line: bool = True) -> DataFrame:
    """Read a wide extract with all the columns it has and clean its missing values.

    `schema` declares the types of known columns; it neither adds nor drops
    any. `fmt` is `parquet` or `csv` (header line, doubled quotes as escapes).
    Fails with an error naming the source when it is missing or unreadable.
    Pass an Observation to receive the row count of the extract when the first
    action runs, without an extra pass.
    """
    try:
        raw = read_options(spark.read, fmt, multi_line).load(path)
    except (PySparkException, Py4JJavaError) as exc:
        raise FileNotFoundError(f"wide extract source unavailable: {path}: {exc}") from exc
    df = typed_wide(raw, schema, tokens)
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    log.info("wide extract %s: %d columns", path, len(df.columns))
    return df
