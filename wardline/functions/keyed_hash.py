"""Keyed hashes that are unpredictable without the secret and deterministic across task retries."""

from __future__ import annotations

import hmac
import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, sha2

from wardline.storage import files
from wardline.storage.scratch import create_scratch_dir


def keyed_hash(
    spark: SparkSession, text: Column, purpose: str, secret: str | None = None
) -> Column:
    """Return a keyed SHA-256 hash of `text` as 64 hex digits.

    If no secret is given, a random one is generated for this expression. A separate key is derived
    for each purpose, so one release reveals nothing about another.

    Spark logs every literal in a query plan, so the key is written to a file and read by a scalar
    subquery instead. The file is in the scratch folder, which already holds real IDs.
    """
    master_key = secrets.token_bytes(32) if secret is None else secret.encode()
    key_path = f"{create_scratch_dir(spark)}/key.txt"
    derived_key = hmac.new(master_key, purpose.encode(), "sha256").hexdigest()
    files.write_text(spark, key_path, f"hash-key-{derived_key}")
    return sha2(concat(spark.read.text(key_path).scalar(), text), 256)
