"""Tonnage breakdowns and consistency checks.

Exported vehicles are a waste category that spans all operations, so a country's recycling rate
can include tonnage that was not treated domestically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from scrapledger.datasets import ALL_WASTE, EXPORTED_WASTE
from scrapledger.functions.numbers import round_for_comparison, safe_divide
from scrapledger.operators.gold import SERIES, filter_countries, build_yearly_panel
from scrapledger.operators.silver import mark_exports
from scrapledger.policy import DEFAULT_POLICY, Policy

# Detail dataset operations: generated, disposed, recovered and recycled (a subset of recovered).
OPERATIONS = ("GEN", "DSP", "RCV", "RCY")


def operation_crosstab(detail: DataFrame) -> DataFrame:
    """Sum typed detail rows by area, year and category, pivoted to one column per operation.

    All values are treated as tonnes regardless of unit. A cell with no values is null, not zero.
    """
    pivot_columns = [
        _tonnes(operation).alias(f"{operation.lower()}_tonnes")
        for operation in OPERATIONS
    ]
    return (
        _filter_known_operations(detail)
        .groupBy("geo", "year", "waste_code")
        .agg(*pivot_columns)
    )


def balance_check(crosstab: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Check that disposed plus recovered tonnes equal generated tonnes, within ``tolerance``.

    ``balanced`` is null if any of the three values is missing.
    """
    residual = round_for_comparison(
        col("gen_tonnes") - col("dsp_tonnes") - col("rcv_tonnes")
    )
    return mark_exports(crosstab).select(
        "geo",
        "year",
        "waste_code",
        "is_export_lens",
        "gen_tonnes",
        "dsp_tonnes",
        "rcv_tonnes",
        residual.alias("residual"),
        (F.abs(residual) <= tolerance).alias("balanced"),
    )


def export_share(detail: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the export share of generated, recovered and recycled tonnes per area and year.

    Area-years without exports are omitted.
    """
    is_export = col("waste_code") == EXPORTED_WASTE
    is_total = col("waste_code") == ALL_WASTE
    share_columns = [
        safe_divide(_tonnes(code, is_export), _tonnes(code, is_total)).alias(
            f"{code.lower()}_share"
        )
        for code in ("GEN", "RCV", "RCY")
    ]
    shares_df = (
        _filter_known_operations(detail)
        .where(is_export | is_total)
        .groupBy("geo", "year")
        .agg(
            bool_or(is_export).alias("has_exports"),
            _tonnes("GEN", is_export).alias("exported_tonnes"),
            _tonnes("GEN", is_total).alias("total_tonnes"),
            *share_columns,
        )
        .where("has_exports")
        .drop("has_exports")
    )
    enriched_df = shares_df.join(countries.select("geo", "country_name"), "geo", "left")
    return enriched_df.select("geo", "country_name", *shares_df.drop("geo").columns)


def domestic_recycling_rate(
    gold: DataFrame, crosstab: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute recycling rates excluding exports, flagging countries that need them to meet target."""
    exports_df = crosstab.where(col("waste_code") == EXPORTED_WASTE).select(
        "geo", "year", col("rcy_tonnes").alias("exported_recycled_tonnes")
    )
    rate = col("recycling_rate")
    weight = col("weight_tonnes")
    target = policy.recycling_target
    domestic_rate = rate - safe_divide(100 * col("exported_recycled_tonnes"), weight)
    reporting_df = filter_countries(gold).where(rate.isNotNull() & (weight > 0))
    return reporting_df.join(exports_df.dropna(), ["geo", "year"]).select(
        "geo",
        "country_name",
        "year",
        rate,
        weight,
        "exported_recycled_tonnes",
        domestic_rate.alias("domestic_rate"),
        ((rate >= target) & (round_for_comparison(domestic_rate) < target)).alias(
            "relies_on_exports"
        ),
    )


def top_waste_categories(detail: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top materials by disposed tonnes per area and year, with their disposal share.

    Ranks and totals are computed separately so that Spark keeps only ``top_n`` rows per group
    before the window shuffle, which it cannot do if the window also sums the group.
    """
    tonnes = col("dsp_tonnes")
    disposed_df = detail.where(col("operation_code") == "DSP")
    is_material = ~col("waste_code").isin(ALL_WASTE, EXPORTED_WASTE)
    materials_df = operation_crosstab(disposed_df).where(is_material & (tonnes > 0))

    window = Window.partitionBy("geo", "year").orderBy(
        round_for_comparison(tonnes).desc(), "waste_code"
    )
    ranked_df = materials_df.withColumn("position", row_number().over(window))
    totals_df = materials_df.groupBy("geo", "year").agg(
        F.sum(tonnes).alias("all_tonnes")
    )
    share = safe_divide(tonnes, col("all_tonnes"))
    return (
        ranked_df.where(col("position") <= top_n)
        .join(totals_df, ["geo", "year"])
        .select(
            "geo",
            "year",
            "position",
            "waste_code",
            tonnes,
            share.alias("disposal_share"),
        )
    )


def rate_consistency(totals: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Compare each published rate in the typed totals with the rate implied by its tonnage."""
    numerator_by_rate = {
        "recycling_rate": "recycled_tonnes",
        "recovery_rate": "recovered_tonnes",
    }
    series = {
        **SERIES,
        "recycled_tonnes": ("RCY_REU", "T"),
        "recovered_tonnes": ("RCV_REU", "T"),
    }
    rate_structs = [
        struct(
            lit(rate_column).alias("rate_name"),
            col(rate_column).alias("published_rate"),
            col(tonnes_column).alias("treated_tonnes"),
            safe_divide(100 * col(tonnes_column), col("weight_tonnes")).alias(
                "implied_rate"
            ),
        )
        for rate_column, tonnes_column in numerator_by_rate.items()
    ]
    abs_diff = F.abs(round_for_comparison(col("published_rate") - col("implied_rate")))
    return (
        build_yearly_panel(totals, series)
        .select("geo", "year", inline(array(*rate_structs)))
        .where(col("published_rate").isNotNull())
        .withColumn("consistent", abs_diff <= tolerance)
    )


def totals_detail_consistency(totals: DataFrame, detail: DataFrame) -> DataFrame:
    """Reconcile generated tonnes between the typed totals and detail datasets per area and year."""
    value = col("obs_value")
    is_generated = (col("operation_code") == "GEN") & value.isNotNull()
    totals_gen = totals.where(is_generated & (col("unit_code") == "T"))
    detail_gen = detail.where(is_generated & (col("waste_code") == ALL_WASTE))
    combined_df = totals_gen.select(
        "geo", "year", value.alias("totals_tonnes")
    ).unionByName(
        detail_gen.select("geo", "year", value.alias("detail_tonnes")),
        allowMissingColumns=True,
    )
    totals_tonnes = F.max("totals_tonnes")
    detail_tonnes = F.max("detail_tonnes")
    finding = (
        when(detail_tonnes.isNull(), "totals_only")
        .when(totals_tonnes.isNull(), "detail_only")
        .when(totals_tonnes == detail_tonnes, "agree")
        .otherwise("differ")
    )
    return combined_df.groupBy("geo", "year").agg(
        totals_tonnes.alias("totals_tonnes"),
        detail_tonnes.alias("detail_tonnes"),
        finding.alias("finding"),
    )


def vehicle_weight_check(panel: DataFrame, factor: float = 1.5) -> DataFrame:
    """Compare each year's tonnes per vehicle with the area's median to detect unit errors.

    A value is plausible if it is positive and between ``median / factor`` and ``median * factor``.
    """
    per_vehicle = col("tonnes_per_vehicle")
    median = col("usual_tonnes_per_vehicle")
    vehicle_count = col("vehicle_count")
    weight = col("weight_tonnes")
    is_plausible = (per_vehicle > 0) & per_vehicle.between(
        median / factor, median * factor
    )
    return (
        panel.where((vehicle_count > 0) & weight.isNotNull())
        .select("geo", "year", vehicle_count, weight)
        .withColumn("tonnes_per_vehicle", safe_divide(weight, vehicle_count))
        .withColumn(
            "usual_tonnes_per_vehicle",
            F.median(per_vehicle).over(Window.partitionBy("geo")),
        )
        .withColumn("is_plausible", is_plausible)
    )


def _filter_known_operations(detail: DataFrame) -> DataFrame:
    return detail.where(col("operation_code").isin(*OPERATIONS))


def _tonnes(operation: str, condition: Column | None = None) -> Column:
    is_operation = col("operation_code") == operation
    return F.sum(
        when(
            is_operation if condition is None else is_operation & condition,
            col("obs_value"),
        )
    )
