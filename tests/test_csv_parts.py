import os

from revlens.sources.raw import find_csv_export, read_raw_csv


def test_all_parts_of_an_export_are_read(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/accounts.parquet")
    os.makedirs(f"{scratch_dir}/accounts_export")
    for part in range(3):
        with open(f"{scratch_dir}/accounts_export/part-{part}.csv", "w") as out:
            out.write(f"Account ID,Industry\nA-{part},Retail\n")
    found = read_raw_csv(spark, find_csv_export(spark, scratch_dir, "accounts"), "accounts")
    assert [r.account_id for r in found.orderBy("line_no").collect()] == ["A-0", "A-1", "A-2"]
