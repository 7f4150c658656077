from wardline.session import run_folder, work_root


def test_work_root_reads_the_session_setting(spark):
    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root + "/wardline/job/")
