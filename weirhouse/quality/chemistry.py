"""Consistency checks across the lab results of a sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.analytics.measurements import SAMPLE_KEY, pivot_minerals

# The equivalent weights of the major ions, in mg per milliequivalent. Alkalinity is reported as calcium carbonate.
CATIONS = {"calcium": 20.04, "magnesium": 12.15, "sodium": 22.99, "potassium": 39.10}
ANIONS = {"chloride": 35.45, "sulfate": 48.03, "alkalinity": 50.04}


def compute_charge_balances(
    results_df: DataFrame, tolerance_percent: float = 5
) -> DataFrame:
    """Compute total cation and anion charge, in meq/L, for each sample that has all seven major minerals.

    Water is electrically neutral, so the totals should match. ``error_percent`` is their difference as a percentage of
    their sum. A sample outside the tolerance is not ``balanced``, which suggests a wrong result or an unmeasured ion.
    """
    cations, anions = (
        sum(F.col(ion) / weight for ion, weight in ions.items())
        for ions in (CATIONS, ANIONS)
    )
    return (
        pivot_minerals(results_df)
        .filter(F.col("minerals") == len(CATIONS) + len(ANIONS))
        .select(
            *SAMPLE_KEY, "sample_time", cations.alias("cations"), anions.alias("anions")
        )
        .withColumn(
            "error_percent",
            F.expr("try_divide(100 * (cations - anions), cations + anions)"),
        )
        .withColumn("balanced", F.abs("error_percent") <= tolerance_percent)
    )
