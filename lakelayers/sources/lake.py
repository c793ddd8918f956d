"""Layer tables addressed by layer and name under configurable roots.

A lake has one root URI per layer (``bronze``, ``silver``, ...). Each root is
any Hadoop location: a local folder, ``hdfs://`` or an S3-compatible store
through ``s3a://``. A table's location is ``<layer root>/<name>.parquet``, a
folder of part files.

For an object store, :func:`s3a_settings` returns the Hadoop settings to put
on the session (``spark.hadoop.fs.s3a.*``). Access keys are read from the
environment and handed to the session only; they are never logged, printed
or placed on a command line. The ``s3a`` connector jars must be on the
cluster's class path.
"""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import DataFrame, SparkSession

from lakelayers.sources import parquet

ACCESS_KEY_ENV = "LAKE_S3_ACCESS_KEY"
SECRET_KEY_ENV = "LAKE_S3_SECRET_KEY"


@dataclasses.dataclass(frozen=True)
class Lake:
    """Where each layer's tables live."""

    roots: dict[str, str]

    def path(self, layer: str, name: str) -> str:
        if layer not in self.roots:
            raise KeyError(f"unknown layer {layer!r}; configured: {sorted(self.roots)}")
        return f"{self.roots[layer].rstrip('/')}/{name}.parquet"

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        return parquet.read_parquet(spark, self.path(layer, name))

    def write(self, df: DataFrame, layer: str, name: str, observation=None) -> str:
        location = self.path(layer, name)
        parquet.write_parquet(df, location, observation=observation)
        return location

    @classmethod
    def under(cls, base: str, layers=("bronze", "silver")) -> "Lake":
        """A lake whose layer roots are sub-folders of one base location."""
        return cls({layer: f"{base.rstrip('/')}/{layer}" for layer in layers})


class _Secret(str):
    """A string that never shows its value in a repr or a log line."""

    def __repr__(self) -> str:
        return "'***'"


def s3a_settings(
    endpoint: str,
    ssl: bool = True,
    path_style: bool = True,
    fail_fast: bool = False,
    environ: dict | None = None,
) -> dict[str, str]:
    """Hadoop settings for an S3-compatible store, keys taken from the environment.

    Apply them with ``SparkSession.builder.config(key, value)`` before the
    session starts (or on the Hadoop configuration of a running one). With
    ``fail_fast`` a wrong endpoint fails in seconds instead of retrying.
    """
    env = os.environ if environ is None else environ
    access = env.get(ACCESS_KEY_ENV)
    secret = env.get(SECRET_KEY_ENV)
    if not access or not secret:
        raise KeyError(f"set {ACCESS_KEY_ENV} and {SECRET_KEY_ENV} in the environment")
    p = "spark.hadoop.fs.s3a."
    out = {
        p + "endpoint": endpoint,
        p + "access.key": _Secret(access),
        p + "secret.key": _Secret(secret),
        p + "path.style.access": str(path_style).lower(),
        p + "impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        p + "connection.ssl.enabled": str(ssl).lower(),
    }
    if fail_fast:
        out.update(
            {
                p + "fast.upload": "false",
                p + "multipart.uploads.enabled": "false",
                p + "attempts.maximum": "1",
                p + "retry.limit": "0",
                p + "connection.establish.timeout": "5000",
                p + "connection.timeout": "5000",
            }
        )
    return out


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Put ``spark.hadoop.*`` settings on a running session's Hadoop configuration."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for key, value in settings.items():
        conf.set(key[len("spark.hadoop."):] if key.startswith("spark.hadoop.") else key, str(value))
