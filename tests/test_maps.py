"""Window selection on stored boxes reaches the Parquet scan."""

from zoneflow import schemas
from zoneflow.plans import maps
from zoneflow.sources.tables import read_table


def test_stored_boxes_push_the_window_into_the_scan(spark, data_dir, tmp_path, capsys):
    root = str(data_dir / "sf0.01")
    zones = read_table(spark, root, "protection_zone")
    path = str(tmp_path / "zones_boxed.parquet")
    maps.write_with_bbox(zones, path)
    window = maps.read_window(spark, path, schemas.PROTECTION_ZONE)
    capsys.readouterr()
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        window.explain()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(xmin,2500000.0)" in plan and "GreaterThanOrEqual(ymax,1075000.0)" in plan
    direct = maps.bbox_filter(maps.with_bbox(zones.select("t_id", "geometrie"))).select("t_id")
    assert sorted(r.t_id for r in window.select("t_id").collect()) == sorted(r.t_id for r in direct.collect())
