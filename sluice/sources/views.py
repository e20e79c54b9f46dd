"""Naming DataFrames so that one SQL statement can combine them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def register_views(frames: dict[str, DataFrame], cache: tuple[str, ...] = ()) -> None:
    """Register each frame as a temporary view; cache the ones named in ``cache``.

    Caching is opt-in: it helps a frame read by several statements in one
    session and costs executor memory otherwise.
    """
    for name, df in frames.items():
        if name in cache:
            df = df.cache()
        df.createOrReplaceTempView(name)
