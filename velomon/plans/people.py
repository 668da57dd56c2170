"""Missing-value cleaning, row-shape checks and file round trips of people.

A value is missing when it is null, or NaN in a double column; empty or
blank text is a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velomon.operators.cleaning import drop_missing, fill_defaults, fill_missing, fill_unknown_names
from velomon.schemas import PERSON
from velomon.session import run_dir
from velomon.sources.files import read_csv_exact, write_csv_new
from velomon.sources.tables import conform, read_table


def _people(spark: SparkSession, table_dir: str) -> DataFrame:
    return conform(read_table(spark, table_dir, "people"), PERSON, by="name")


def na_drop_any(spark: SparkSession, table_dir: str) -> DataFrame:
    """People rows with no missing value."""
    return drop_missing(_people(spark, table_dir), "any")


NA_DROP_ANY_SQL = """SELECT * FROM people WHERE id IS NOT NULL AND name IS NOT NULL
AND age IS NOT NULL AND height IS NOT NULL AND NOT isnan(height)"""


def na_drop_all(spark: SparkSession, table_dir: str) -> DataFrame:
    """People (name, age, height) unless all three are missing."""
    return drop_missing(_people(spark, table_dir).select("name", "age", "height"), "all")


NA_DROP_ALL_SQL = """SELECT name, age, height FROM people
WHERE NOT (name IS NULL AND age IS NULL AND (height IS NULL OR isnan(height)))"""


def na_drop_subset_any(spark: SparkSession, table_dir: str) -> DataFrame:
    """People rows with both age and height present."""
    return drop_missing(_people(spark, table_dir), "any", ["age", "height"])


NA_DROP_SUBSET_ANY_SQL = """SELECT * FROM people
WHERE age IS NOT NULL AND height IS NOT NULL AND NOT isnan(height)"""


def na_drop_subset_all(spark: SparkSession, table_dir: str) -> DataFrame:
    """People rows unless both age and height are missing."""
    return drop_missing(_people(spark, table_dir), "all", ["age", "height"])


NA_DROP_SUBSET_ALL_SQL = """SELECT * FROM people
WHERE NOT (age IS NULL AND (height IS NULL OR isnan(height)))"""


def na_fill_numeric(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing heights become 0.0."""
    return fill_missing(_people(spark, table_dir), 0.0, ["height"])


NA_FILL_NUMERIC_SQL = """SELECT id, name, age,
       CASE WHEN height IS NULL OR isnan(height) THEN 0.0 ELSE height END AS height FROM people"""

# Default per column for missing values.
FILL_DEFAULTS = {"age": 2, "height": 0.0, "name": "UNKNOWN"}


def na_fill_map(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing values filled with a default per column."""
    return fill_defaults(_people(spark, table_dir), FILL_DEFAULTS)


NA_FILL_MAP_SQL = """SELECT id, coalesce(name, 'UNKNOWN') AS name, coalesce(age, 2) AS age,
       CASE WHEN height IS NULL OR isnan(height) THEN 0.0 ELSE height END AS height FROM people"""


def people_gap_cleaning(spark: SparkSession, table_dir: str) -> DataFrame:
    """Null and empty names become 'UNKNOWN'; numeric gaps stay."""
    return fill_unknown_names(_people(spark, table_dir))


PEOPLE_GAP_CLEANING_SQL = """SELECT id, CASE WHEN name IS NULL OR name = '' THEN 'UNKNOWN' ELSE name END AS name,
       age, height FROM people"""


def gap_cleaning_job(spark: SparkSession, people_path: str, out_path: str) -> None:
    """Read people parquet at ``people_path``, clean names, write parquet."""
    fill_unknown_names(conform(spark.read.parquet(people_path), PERSON)) \
        .write.mode("errorifexists").parquet(out_path)


def row_shape(df: DataFrame, shape=(T.StringType(), T.IntegerType(), T.DoubleType()),
              cols=("name", "age", "height")) -> F.Column:
    """'test' when the columns have the expected types (checked once on the
    schema) and all hold a value - NaN counts as a double - else "don't know"."""
    types_match = all(df.schema[c].dataType == t for c, t in zip(cols, shape))
    if not types_match:
        return F.lit("don't know")
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return F.when(present, F.lit("test")).otherwise(F.lit("don't know"))


def classify_row_shape(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each person labelled by whether name, age and height are all present."""
    people = _people(spark, table_dir)
    return people.select("id", row_shape(people).alias("value"))


CLASSIFY_ROW_SHAPE_SQL = """SELECT id, CASE WHEN name IS NOT NULL AND age IS NOT NULL AND height IS NOT NULL
       THEN 'test' ELSE 'don''t know' END AS value FROM people"""


def records_to_table(spark: SparkSession, records, names: list[str], types: list[str],
                     verify: bool = True) -> DataFrame:
    """Name the fields of a distributed collection of positional records.

    ``verify`` checks every record against the types in the Python workers;
    records that come from a typed table can skip that per-row cost.
    """
    schema = ", ".join(f"{n} {t}" for n, t in zip(names, types))
    return spark.createDataFrame(records, schema, verifySchema=verify)


def people_from_collection(spark: SparkSession, table_dir: str) -> DataFrame:
    """People held as a distributed collection of plain tuples, turned back
    into a table with named columns."""
    records = _people(spark, table_dir).rdd.map(tuple)
    return records_to_table(spark, records,
                            ["person_id", "person_name", "person_age", "person_height"],
                            ["bigint", "string", "int", "double"], verify=False)


PEOPLE_FROM_COLLECTION_SQL = """SELECT id AS person_id, name AS person_name, age AS person_age,
       height AS person_height FROM people"""


def csv_roundtrip_job(spark: SparkSession, people: DataFrame, path: str) -> DataFrame:
    """Write people as headerless CSV (refusing an existing target) and read it back."""
    write_csv_new(people.select("id", "name", "age", "height"), path)
    return read_csv_exact(spark, path, PERSON)


def people_csv_roundtrip(spark: SparkSession, table_dir: str) -> DataFrame:
    """People written to headerless CSV and read back unchanged."""
    return csv_roundtrip_job(spark, _people(spark, table_dir), run_dir(spark, "people-csv"))


PEOPLE_CSV_ROUNDTRIP_SQL = "SELECT id, name, age, height FROM people"
