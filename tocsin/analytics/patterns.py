"""Frequent itemset mining over region, attack type, target type and group."""

from functools import reduce
from itertools import combinations
from operator import mul

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.literals import nested_literal
from tocsin.functions.measures import total
from tocsin.functions.text import is_known
from tocsin.schemas import ATTACK_TYPE_FK, LOCATION_FK, PRIMARY_GROUP_FK, TARGET_TYPE_FK
from tocsin.sources.warehouse import open_star
from tocsin.workspace import collect_with_limit, materialize_with_metrics

_ATTRIBUTE_DIMENSIONS = {
    "region_txt": LOCATION_FK,
    "attacktype_name": ATTACK_TYPE_FK,
    "targettype_name": TARGET_TYPE_FK,
    "group_name": PRIMARY_GROUP_FK,
}


def frequent_incident_patterns(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find patterns of two to four known attribute values with support of at least ``1 / one_in``.

    ``lift`` is the ratio of a pattern's support to that expected if its attributes were
    independent. A frequent pattern can only contain frequent values (the Apriori property), and an
    attribute has at most ``one_in`` of those. All other values are set to null before patterns are
    generated.
    """
    star = open_star(spark, data_dir)
    for attr, foreign_key in _ATTRIBUTE_DIMENSIONS.items():
        star = star.where(foreign_key.dimension, is_known(attr))
    attributes = list(_ATTRIBUTE_DIMENSIONS)
    by_group_id = (
        star.events(
            "primary_group_id", inner=[TARGET_TYPE_FK, ATTACK_TYPE_FK, LOCATION_FK]
        )
        .groupBy(*attributes[:-1], "primary_group_id")
        .agg(F.count("*").alias("n_events"))
    )
    combination_counts, metrics = materialize_with_metrics(
        star.label(by_group_id, PRIMARY_GROUP_FK), n_events=F.sum("n_events")
    )
    total_events = metrics["n_events"] or 1
    is_frequent = F.col("n_events") * one_in >= total_events

    by_item = combination_counts.unpivot(
        "n_events", attributes, "trait", "value"
    ).groupBy("trait", "value")
    frequent_items = by_item.agg(total("n_events")).where(is_frequent)
    item_support: dict[str, dict[str, float]] = {attr: {} for attr in attributes}
    for attr, value, count in collect_with_limit(
        frequent_items, len(attributes) * one_in, "values"
    ):
        item_support[attr][value] = count / total_events
    support_exprs = {
        attr: F.try_element_at(
            nested_literal(item_support[attr], "map<string, double>"), attr
        )
        for attr in attributes
    }

    pruned_counts = combination_counts.select(
        *(
            F.when(support_exprs[attr].isNotNull(), F.col(attr)).alias(attr)
            for attr in attributes
        ),
        "n_events",
    )
    grouping_sets = [
        subset for size in (2, 3, 4) for subset in combinations(attributes, size)
    ]
    null_count = sum(F.isnull(attr).cast("int") for attr in attributes)
    support = F.col("n_events") / total_events
    expected_support = reduce(
        mul, (F.coalesce(support_exprs[attr], F.lit(1.0)) for attr in attributes)
    )
    return (
        pruned_counts.groupingSets(grouping_sets, *attributes)
        .agg(total("n_events"), F.bit_count(F.grouping_id()).alias("n_free"))
        .where(is_frequent & (null_count == F.col("n_free")))
        .select(
            *attributes,
            "n_events",
            support.alias("support"),
            (support / expected_support).alias("lift"),
        )
    )
