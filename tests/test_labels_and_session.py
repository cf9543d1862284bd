"""Label parsing edge cases and where jobs put their output."""

from sentiflow.functions.labels import binarize_label
from sentiflow.session import checkpoint_root, scratch_path


def test_binarize_label_edges(spark):
    # Made-up label texts for the test.
    values = ["4", " 4", "4 ", "\t4\n", "2", "0", "00", "+4", "-3", "-0", "99999999999999999999", "neg",
              "target", "", "   ", "4.0", "4a", None]
    df = spark.createDataFrame([(v,) for v in values], "target string")
    got = [r[0] for r in df.select(binarize_label("target")).collect()]
    assert got == [1, 1, 1, 1, 1, 0, 0, 1, 0, 0, 1, None, None, None, None, None, None, None]


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a.startswith(root + "/") and b.startswith(root + "/") and a != b
