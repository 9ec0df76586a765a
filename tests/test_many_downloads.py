"""Tests for drop folders with many small files. All files are synthetic."""

from hashlib import sha256

from hearthbook.jobs import loading
from hearthbook.sources import drop_folders
from hearthbook.toolkit.files import Location
from tests.support import assert_same_rows, collect_rows
from tests.test_downloads import EDGE_CASE_FILES, HEADER, write_drop_folder


def test_mounted_folders_are_listed_and_read_on_executors(
    spark, tmp_path, remote_path, monkeypatch
):
    contents = {**EDGE_CASE_FILES, "plain.csv": HEADER}
    files = [
        (0, household_id, name, 0, text)
        for household_id in range(-2, 3)
        for name, text in contents.items()
    ]
    write_drop_folder(tmp_path, [*files, (0, "007", "stray.csv", 0, HEADER)])
    hadoop_listing = collect_rows(drop_folders.list_files(spark, f"{remote_path}/drop"))
    driver_paths = []
    original_init = Location.__init__
    monkeypatch.setattr(
        Location,
        "__init__",
        lambda *args: driver_paths.append(args[-1]) or original_init(*args),
    )

    assert_same_rows(
        listing_df := drop_folders.list_files(spark, f"{tmp_path}/drop"), hadoop_listing
    )
    imported_df = loading.import_drop_folders(
        spark, f"{tmp_path}/data", f"{tmp_path}/drop"
    )
    digests = [
        (household_id, name, sha256(text.encode()).hexdigest())
        for _, household_id, name, _, text in files
    ]
    assert_same_rows(imported_df.select("household_id", "file_name", "digest"), digests)
    assert not [path for path in driver_paths if "household_id=" in path]

    (tmp_path / "drop/household_id=1/plain.csv").unlink()
    assert (
        drop_folders.read_files(listing_df, f"{tmp_path}/drop").count()
        == len(files) - 1
    )


def test_small_files_are_packed_into_fewer_tasks(spark, tmp_path, out):
    households = range(400)
    sc = spark.sparkContext
    job_group = "many downloads"
    write_drop_folder(
        tmp_path,
        [
            (0, n, "transactions.csv", 0, f"{HEADER}\n2026-01-05,Card,Shop,Food,{n}")
            for n in households
        ],
    )
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        transactions_df = loading.read_transactions(
            spark, str(tmp_path), out, drop_dir=f"{tmp_path}/drop"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(
        transactions_df.select("household_id", "amount"), [(n, n) for n in households]
    )
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < len(households) / 2
    )
