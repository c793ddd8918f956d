"""Plan shapes: the raw load is map-only and JVM-side; inference shuffles little."""

from filetools import write
from lakelayers.operators import transforms
from lakelayers.sources import csv


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_load_plan_is_map_only(spark, tmp):
    for k in range(3):
        write(f"{tmp}/raw/p{k}.csv", "a,b,c\n" + "\n".join(f"{i},{i}.5,x{i}" for i in range(50)) + "\n")
    read = csv.read_csv_folder(spark, f"{tmp}/raw")
    plan = _plan(transforms.stamp(read.data))
    assert "Exchange" not in plan
    assert "Python" not in plan and "BatchEval" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_inference_shuffles_only_partial_aggregates(spark, tmp):
    for k in range(3):
        write(f"{tmp}/raw/p{k}.csv", "a,b\n" + "\n".join(f"{i},{i}.5" for i in range(50)) + "\n")
    files = csv.find_csv_files(spark, f"{tmp}/raw")
    lines = csv.data_lines(csv.read_lines(spark, files), files[0].header)
    fields = csv.split_fields(lines, 2).selectExpr(csv.FILE_COLUMN, "_0", "_1")
    cells = csv._cells(fields, 2, (csv.FILE_COLUMN,))
    agg = cells.groupBy(csv.FILE_COLUMN, "_pos").count()
    plan = _plan(agg)
    # Partial aggregation before the one exchange, final after it.
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:string>" in plan
