"""Test helper for recording the DataFrame method calls a job makes."""

from pyspark.sql import DataFrame, SparkSession


def spy_on_dataframe_method(
    monkeypatch, spark: SparkSession, method: str, capture=lambda df: df
) -> list:
    """Patch a DataFrame method and return a list that records `capture(df)` for each call."""
    df_class, calls = type(spark.range(0)), []
    original = getattr(df_class, method)

    def wrapper(df: DataFrame, *args, **kwargs):
        calls.append(capture(df))
        return original(df, *args, **kwargs)

    monkeypatch.setattr(df_class, method, wrapper)
    return calls
