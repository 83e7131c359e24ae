"""How large a result's input is, and how many tasks it therefore needs."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from tallyard.storage import folders

# The sheets compress to a few bytes per row, so this is about half a million rows.
INPUT_BYTES_PER_TASK = 4 * 1024 * 1024

_FILE_SAMPLE_SIZE = 64


def estimate_input_bytes(rows: DataFrame) -> int:
    """The size of the files that the rows come from; of many files, an estimate. Starts no job."""
    files = sorted(rows.inputFiles())
    measured = files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    total = sum(
        folders.size_in_bytes(rows.sparkSession, unquote(file)) for file in measured
    )
    return total * len(files) // max(len(measured), 1)


def estimate_task_count(rows: DataFrame) -> int:
    """So many tasks that each gets a bounded share of the rows, and one per core at least."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(cores, -(-estimate_input_bytes(rows) // INPUT_BYTES_PER_TASK))
