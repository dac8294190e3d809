"""Check a warehouse against primary key, foreign key and length constraints."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.literals import create_local_df
from tocsin.functions.measures import total
from tocsin.operators.star import Star
from tocsin.schemas import DIMENSIONS, FACT_EVENTS, FOREIGN_KEYS, STAR_TABLES
from tocsin.sources.warehouse import open_star

# Maximum length of each name column, in characters.
LENGTH_LIMITS = {
    "region_txt": 100,
    "country_txt": 100,
    "city": 255,
    "attacktype_name": 255,
    "targettype_name": 255,
    "group_name": 255,
}
_LENGTH_LIMITED_COLUMNS = [
    (table, name)
    for table in DIMENSIONS
    for name in table.values
    if name in LENGTH_LIMITS
]
_RULE_COLUMNS = ("table_name", "column_name", "rule")


class IntegrityError(RuntimeError):
    """Raised when a warehouse violates a constraint that its load jobs guarantee."""


def check_primary_keys(star: Star) -> DataFrame:
    """Return primary key violations in all tables: null keys and duplicates after the first row."""
    keys = [
        star[table].selectExpr(
            f"'{table.name}' AS table_name",
            f"'{table.key}' AS column_name",
            f"{table.key} AS id",
        )
        for table in STAR_TABLES
    ]
    key_counts = (
        reduce(DataFrame.union, keys).groupBy("table_name", "column_name", "id").count()
    )
    return key_counts.where("id IS NULL OR count > 1").selectExpr(
        "table_name",
        "column_name",
        "if(id IS NULL, 'null_key', 'repeated_key') AS rule",
        "if(id IS NULL, count, count - 1) AS violations",
    )


def check_foreign_keys(star: Star) -> DataFrame:
    """Return violations for non-null foreign keys with no dimension row. Scans the facts once."""
    columns = [key.column for key in FOREIGN_KEYS]
    referenced_ids = (
        star.facts.select(F.posexplode(F.array(*columns)).alias("key_no", "id"))
        .where("id IS NOT NULL")
        .groupBy("key_no", "id")
        .count()
    )
    dimension_ids = [
        star[key.dimension].selectExpr(
            f"{key_no} AS key_no", f"{key.dimension.key} AS id"
        )
        for key_no, key in enumerate(FOREIGN_KEYS)
    ]
    return referenced_ids.join(
        reduce(DataFrame.union, dimension_ids), ["key_no", "id"], "left_anti"
    ).select(
        F.lit(FACT_EVENTS.name).alias("table_name"),
        F.lit(columns)[F.col("key_no")].alias("column_name"),
        F.lit("orphan").alias("rule"),
        F.col("count").alias("violations"),
    )


def check_name_lengths(star: Star) -> DataFrame:
    """Return violations for names that exceed ``LENGTH_LIMITS``, measured in code points."""
    violations = [
        star[table]
        .where(F.length(name) > LENGTH_LIMITS[name])
        .selectExpr(f"'{table.name}'", f"'{name}'", "'too_long'", "1L")
        .toDF(*_RULE_COLUMNS, "violations")
        for table, name in _LENGTH_LIMITED_COLUMNS
    ]
    return reduce(DataFrame.union, violations)


def audit_integrity(star: Star) -> DataFrame:
    """Count the rows that violate each rule, including rules with no violations."""
    rules = [
        *((table.name, table.key, "null_key") for table in STAR_TABLES),
        *((table.name, table.key, "repeated_key") for table in STAR_TABLES),
        *((FACT_EVENTS.name, key.column, "orphan") for key in FOREIGN_KEYS),
        *((table.name, name, "too_long") for table, name in _LENGTH_LIMITED_COLUMNS),
    ]
    all_rules = create_local_df(
        star.facts.sparkSession,
        [dict(zip(_RULE_COLUMNS, rule)) for rule in rules],
        "table_name string, column_name string, rule string, violations bigint",
    )
    results = [
        all_rules,
        check_primary_keys(star),
        check_foreign_keys(star),
        check_name_lengths(star),
    ]
    return (
        reduce(DataFrame.unionByName, results)
        .groupBy(*_RULE_COLUMNS)
        .agg(total("violations"))
    )


def require_no_orphans(star: Star) -> None:
    """Raise ``IntegrityError`` if any non-null foreign key has no matching dimension row."""
    orphan_counts = dict(
        check_foreign_keys(star)
        .groupBy("column_name")
        .agg(total("violations"))
        .collect()
    )
    if orphan_counts:
        raise IntegrityError(
            f"Some facts point at absent dimension rows: {orphan_counts}"
        )


def audit_warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the primary key, foreign key and length violations in the warehouse."""
    return audit_integrity(open_star(spark, data_dir))
