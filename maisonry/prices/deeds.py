"""Deed-level prices, repeat sales and parcel grouping from the sales register."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maisonry.functions.text import strip_to_null
from maisonry.operators.components import connected_components
from maisonry.operators.frames import with_columns_no_inline, null_safe_join, union_all
from maisonry.operators.merge import deduplicate_batch
from maisonry.prices.cleaning import dwelling_lines, line_department
from maisonry.session import materialize

_DWELLING_KEYS = ("parcel", "lot", "type_bien")


def deed_prices(lines: DataFrame) -> DataFrame:
    """Compute the price per square metre of each deed.

    Every line of a deed repeats its full price, so that price is taken once and divided by the total area
    of the deed's distinct dwellings.
    """
    keyed_lines = with_columns_no_inline(
        dwelling_lines(lines),
        {"deed": strip_to_null("id_mutation"), **_parcel_lot_columns()},
    )
    dwellings = (
        keyed_lines.filter(F.isnotnull("deed"))
        .groupBy("deed", *_DWELLING_KEYS, "surface")
        .agg(
            F.min("date_mutation").alias("signed"),
            F.count("*").alias("lines"),
            F.max("valeur").alias("valeur"),
        )
    )
    deeds = dwellings.groupBy(F.col("deed").alias("id_mutation")).agg(
        F.min("signed").alias("date_mutation"),
        F.sum("lines").alias("n_lines"),
        F.count("*").alias("n_dwellings"),
        F.sum("surface").alias("surface"),
        F.max("valeur").alias("valeur"),
    )
    return deeds.withColumn("prix_m2", F.col("valeur") / F.col("surface"))


def repeat_sales(sales: DataFrame) -> DataFrame:
    """Pair each sale with the previous sale of the same dwelling, identified by parcel, lot and type.

    Sales are deduplicated to the first line per dwelling and day, which also bounds the window partition size.
    """
    keyed_sales = with_columns_no_inline(
        sales.filter(F.isnotnull("date_mutation")), _parcel_lot_columns()
    )
    dwelling_sales = keyed_sales.filter(F.isnotnull("parcel")).select(
        *_DWELLING_KEYS, "date_mutation", "line_id", "prix_m2", "code_departement"
    )
    deduplicated = deduplicate_batch(
        dwelling_sales, [*_DWELLING_KEYS, "date_mutation"], ["line_id"], keep="first"
    )
    dwelling_window = Window.partitionBy(*_DWELLING_KEYS).orderBy("date_mutation")
    paired = deduplicated.withColumn(
        "before",
        F.lag(F.struct("line_id", "date_mutation", "prix_m2")).over(dwelling_window),
    )
    return paired.filter(F.isnotnull("before")).select(
        "line_id",
        F.col("before.line_id").alias("previous_line_id"),
        F.col("parcel").alias("id_parcelle"),
        "type_bien",
        "date_mutation",
        F.datediff("date_mutation", "before.date_mutation").alias("days_held"),
        (F.col("prix_m2") / F.col("before.prix_m2")).alias("price_ratio"),
        line_department().alias("departement"),
    )


def parcel_groups(lines: DataFrame) -> DataFrame:
    """Group parcels that share a deed, directly or transitively, into connected components.

    Each deed links its parcels to its smallest parcel id (the anchor) instead of linking every pair. Deeds
    are counted at their anchor, so each is counted exactly once per component.
    """
    keyed_lines = with_columns_no_inline(
        lines,
        {"deed": strip_to_null("id_mutation"), "node": strip_to_null("id_parcelle")},
    )
    deed_parcels = materialize(keyed_lines.select("deed", "node").dropna().distinct())
    anchors = materialize(
        deed_parcels.groupBy("deed").agg(
            F.min("node").alias("anchor"), F.max("node").alias("last")
        )
    )
    edges = deed_parcels.join(anchors.filter(F.col("anchor") < F.col("last")), "deed")
    labels = connected_components(
        edges.select(F.col("node").alias("a"), F.col("anchor").alias("b"))
    )

    node_rows = union_all(
        [
            deed_parcels.select("node"),
            anchors.select(F.col("anchor").alias("node"), "deed"),
        ]
    )
    parcels = materialize(
        node_rows.groupBy("node")
        .agg(F.count("deed").alias("deeds"))
        .join(labels, "node", "left")
    )
    connected = parcels.filter(F.isnotnull("component"))
    isolated = parcels.filter(F.isnull("component"))
    component_stats = connected.groupBy("component").agg(
        F.min("node").alias("group_parcelle"),
        F.count("*").alias("n_parcels"),
        F.sum("deeds").alias("n_deeds"),
    )
    grouped = null_safe_join(
        connected.select(F.col("node").alias("id_parcelle"), "component"),
        component_stats,
        ["component"],
    )
    return grouped.drop("component").union(
        isolated.select("node", "node", F.lit(1), "deeds")
    )


def _parcel_lot_columns() -> dict[str, Column]:
    return {"parcel": strip_to_null("id_parcelle"), "lot": strip_to_null("lot1_numero")}
