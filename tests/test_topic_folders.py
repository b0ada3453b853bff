"""Topics whose export is a folder of part files give what the same export gives as one file."""

import shutil

import pytest

from millrace.plans import changes, imports, logins
from millrace.sources.topics import TOPIC_SCHEMA, read_topic
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def in_folders(spark, sf0001, tmp_path_factory):
    """The topics of the smallest tables, each as a folder of three files."""
    root = tmp_path_factory.mktemp("topics")
    for name in ("user_change_messages", "login_messages", "import_messages"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_change_log(spark, sf0001, in_folders):
    assert assert_same(changes.cdc_change_log(spark, in_folders), changes.CDC_CHANGE_LOG_SQL, sf0001) > 0
    assert assert_same(changes.change_classification(spark, in_folders), changes.CHANGE_CLASSIFICATION_SQL, sf0001) > 0


def test_login_load(spark, sf0001, in_folders):
    assert assert_same(logins.login_stream_load(spark, in_folders), logins.LOGIN_STREAM_LOAD_SQL, sf0001) > 0


def test_login_load_without_a_usable_message(spark, workdir):
    spark.createDataFrame([(0, 1, None, None)], TOPIC_SCHEMA).write.parquet(f"{workdir}/login_messages.parquet")
    assert logins.login_stream_load(spark, workdir).count() == 0


def test_import_load(spark, sf0001, in_folders):
    assert assert_same(imports.marked_import_load(spark, in_folders), imports.MARKED_IMPORT_LOAD_SQL, sf0001) > 0


def test_import_load_without_a_marker(spark, workdir):
    record = b'{"id": 1, "product": "p", "amount": 1.0}'  # made up for the test
    spark.createDataFrame([(0, 1, None, record)], TOPIC_SCHEMA).write.parquet(f"{workdir}/import_messages.parquet")
    assert imports.marked_import_load(spark, workdir).count() == 0


@pytest.mark.parametrize("tables", [1, 2])
def test_a_topic_beside_partitioned_tables(spark, sf0001, workdir, tables):
    root = str(workdir)
    for n in range(tables):
        spark.range(4).selectExpr("id", "id % 2 AS day").write.partitionBy("day").parquet(f"{root}/sales_{n}.parquet")
    shutil.copy(f"{sf0001}/import_messages.parquet", root)
    assert read_topic(spark, root, file_glob=imports.TOPIC_FILES).columns == TOPIC_SCHEMA.fieldNames()
    assert assert_same(imports.imported_records(spark, root), imports.IMPORTED_RECORDS_SQL, sf0001) > 0
    assert assert_same(imports.marked_import_load(spark, root), imports.MARKED_IMPORT_LOAD_SQL, sf0001) > 0
