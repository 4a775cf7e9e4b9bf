"""Settings for reading and writing an S3-compatible object store through ``s3a://`` paths.

The history files, Parquet copies and serving tables can all live in an
object store; every reader and writer here accepts ``s3a://bucket/...``
paths once the session carries these settings.  Credentials are supplied by
the caller (or better, by the cluster's credential provider) and are never
stored by the library.
"""

from __future__ import annotations


def s3a_settings(
    endpoint: str | None = None,
    access_key: str | None = None,
    secret_key: str | None = None,
    path_style: bool = True,
    ssl: bool | None = None,
) -> dict[str, str]:
    """Spark settings for an S3-compatible store (custom endpoint, static keys, path-style)."""
    settings = {"spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem"}
    if endpoint:
        settings["spark.hadoop.fs.s3a.endpoint"] = endpoint
        secure = ssl if ssl is not None else endpoint.startswith("https://")
        settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] = str(secure).lower()
    if access_key and secret_key:
        settings["spark.hadoop.fs.s3a.access.key"] = access_key
        settings["spark.hadoop.fs.s3a.secret.key"] = secret_key
        settings["spark.hadoop.fs.s3a.aws.credentials.provider"] = (
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
        )
    settings["spark.hadoop.fs.s3a.path.style.access"] = str(path_style).lower()
    return settings


def history_path(bucket: str, prefix: str = "landing/events") -> str:
    """The ``s3a://`` path of the landed history in ``bucket``."""
    return f"s3a://{bucket}/{prefix.strip('/')}/"
