"""User-defined functions: the few per-row rules Spark has no built-in for.

All are Arrow-batched pandas UDFs. Each is built by a factory so the Python
function is a closure: it is shipped to executors by value and workers need
no copy of this package on their path.
"""


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _celsius_udf():
    import pandas as pd

    def convert(value: pd.Series, unit: pd.Series) -> pd.Series:
        converted = (value - 32) * 5 / 9
        return converted.where(unit == "F", value)

    return F.pandas_udf(convert, T.DoubleType())


def fahrenheit_to_celsius(value: Column, unit: Column) -> Column:
    """Celsius value of a reading: ``(value - 32) * 5 / 9`` when its unit is F."""
    return _celsius_udf()(value, unit)


def weighted_mean(df: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """Rows ``n``, total ``weight`` and weighted ``mean`` of ``value`` per ``key``.

    The user function adds up each Arrow batch by key and built-in sums add up
    the batches, so no group is ever held whole. The mean is null where the weights add up to 0.
    """

    def add_up(batches):
        for rows in batches:
            rows["total"] = rows["value"] * rows["weight"]
            yield rows.groupby("key", as_index=False).agg(n=("weight", "size"), weight=("weight", "sum"), total=("total", "sum"))

    columns = [F.col(key).alias("key"), F.col(value).cast("double").alias("value"), F.col(weight).cast("double").alias("weight")]
    sums = df.select(*columns).mapInPandas(add_up, f"key {df.schema[key].dataType.simpleString()}, n long, weight double, total double")
    return sums.groupBy(F.col("key").alias(key)).agg(
        F.sum("n").alias("n"), F.sum("weight").alias("weight"), F.try_divide(F.sum("total"), F.sum("weight")).alias("mean"))


def _text_udf(casefold: bool):
    import pandas as pd

    def normalise(text: pd.Series) -> pd.Series:
        import unicodedata

        if casefold:
            return text.map(lambda s: unicodedata.normalize("NFKC", s).casefold(), na_action="ignore")
        return text.map(lambda s: unicodedata.normalize("NFKC", s), na_action="ignore")

    return F.pandas_udf(normalise, T.StringType())


def nfkc(text: Column) -> Column:
    """Unicode compatibility normalisation (NFKC): full-width letters become ASCII."""
    return _text_udf(False)(text)


def nfkc_casefold(text: Column) -> Column:
    """NFKC followed by Unicode case folding, for case- and width-blind matching."""
    return _text_udf(True)(text)
