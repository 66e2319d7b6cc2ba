"""Download files to the landing zone in parallel on the executors."""

import uuid
from collections.abc import Iterator
from http.client import HTTPException
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from railcast.sources.landing import Landing
from railcast.storage.scratch import materialize

MAX_PARALLEL_REQUESTS = 8
TIMEOUT_SECONDS = 60


def download(
    requests: DataFrame, landing: Landing, parallelism: int = MAX_PARALLEL_REQUESTS
) -> DataFrame:
    """Download each ``url`` to its ``path`` in the landing zone; return both columns and the ``error``, if any.

    A failed request writes no file, so the next fetch plan includes it again. Each file is written to a temporary
    path and then renamed, so batch loads and streams never read partial files and task retries are idempotent.
    """
    filesystem, root = landing.folder.for_tasks()

    def fetch(url: str, path: str) -> str | None:
        try:
            with urlopen(
                Request(url, headers={"Accept": "application/json"}),
                timeout=TIMEOUT_SECONDS,
            ) as response:
                content = response.read()
        except (OSError, HTTPException) as error:
            return str(error)
        folder = f"{root}/{path}".rpartition("/")[0]
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path) as file:
            file.write(content)
        filesystem.move(temp_path, f"{root}/{path}")
        return None

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "error",
                pa.array([fetch(**row) for row in batch.to_pylist()], pa.string()),
            )

    repartitioned_df = requests.select("url", "path").repartition(parallelism)
    return materialize(
        repartitioned_df.mapInArrow(
            fetch_partition, "url string, path string, error string"
        )
    )
