"""Downloading monthly extracts from the publisher into shared storage, on the executors.

Each task downloads its share of the manifest in 8 KiB chunks to a temporary name
starting with '_' (which file readers ignore) and renames it into place only when the
transfer completed, so a retried or speculative task never leaves a partial file.  A
transfer error fails the task; Spark retries it and finally fails the job.
``dest_dir`` must be a folder all executors see under the same path (a shared mount).
"""

from __future__ import annotations

import os
import shutil
import urllib.request
import uuid

import pandas as pd
from pyspark.sql import DataFrame

FETCH_SCHEMA = "load_period date, url string, path string, n_bytes bigint"


def copy_whole(response, target, chunk: int = 8192) -> None:
    """Copy a response's body; raises ``OSError`` if it ends before the length its header announces."""
    shutil.copyfileobj(response, target, chunk)
    announced = response.headers.get("Content-Length")
    if announced is not None and target.tell() != int(announced):
        raise OSError(f"transfer ended after {target.tell()} of {announced} bytes")


def fetch_extracts(manifest: DataFrame, dest_dir: str, name_column: str = "archive_name", parallelism: int | None = None,
                   timeout: float = 300.0, chunk: int = 8192) -> DataFrame:
    """Download every ``url`` of the manifest to ``dest_dir/<name>``; returns one row per file."""
    def fetch(batches):
        os.makedirs(dest_dir, exist_ok=True)
        for pdf in batches:
            out = []
            for lp, url, name in zip(pdf["load_period"], pdf["url"], pdf[name_column]):
                final = os.path.join(dest_dir, name)
                tmp = os.path.join(dest_dir, f"_{uuid.uuid4().hex}-{name}")
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as resp, open(tmp, "wb") as fh:
                        copy_whole(resp, fh, chunk)
                    os.replace(tmp, final)
                except BaseException:
                    if os.path.exists(tmp):
                        os.remove(tmp)
                    raise
                out.append((lp, url, final, os.path.getsize(final)))
            yield pd.DataFrame(out, columns=["load_period", "url", "path", "n_bytes"])

    n = parallelism or max(1, manifest.sparkSession.sparkContext.defaultParallelism)
    return manifest.select("load_period", "url", name_column).repartition(n).mapInPandas(fetch, FETCH_SCHEMA)
