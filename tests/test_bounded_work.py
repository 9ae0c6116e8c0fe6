"""Work that a whole job does once, however many of its outputs need it."""

from revlens.operators import quality
from revlens.plans import batch
from revlens.schemas import EXPORT_SPECS

from .fixtures import write_case

NAMES = [s.name for s in EXPORT_SPECS]


def reads_raw(df, folder):
    return any(f"{folder}/{name}.parquet" in path for path in df.inputFiles() for name in NAMES)


def test_the_issue_log_reads_what_the_ingest_job_typed(spark, scratch_dir, monkeypatch):
    folder = write_case(spark, f"{scratch_dir}/raw")
    given = []
    monkeypatch.setattr(quality, "issue_log", lambda raw, clean, log=quality.issue_log: given.append(clean) or log(raw, clean))
    batch.ingest_clean_tables(spark, folder, f"{scratch_dir}/out")
    assert not [name for name in NAMES[1:] if reads_raw(getattr(given[0], f"{name}_typed"), folder)]
