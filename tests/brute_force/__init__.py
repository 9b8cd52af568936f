"""Row-by-row reference implementations of the jobs, which share no code with the library.

Each ``BruteForceReference`` method named after a job returns that job's expected rows as tuples.
"""

from functools import cache

import pyarrow.parquet as pq

from tests.brute_force.archive import ArchiveJobs
from tests.brute_force.payloads import PayloadJobs
from tests.brute_force.schemas import SchemaJobs
from tests.brute_force.spool import SpoolJobs
from tests.brute_force.tools import Record


class BruteForceReference(SpoolJobs, SchemaJobs, ArchiveJobs, PayloadJobs):
    def __init__(self, data_dir):
        self.data_dir = data_dir

    @cache
    def table(self, name):
        rows = pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        return [Record(**row) for row in rows]
