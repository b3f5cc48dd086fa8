"""Jobs that build facility catchment features from rasters and exposure sites,
and the facility components derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.context import materialize, run_folder
from screenwise.operators import pca
from screenwise.operators import spatial as G
from screenwise.operators.joins import broadcast_if_small
from screenwise.plans.inputs import clean, table

FEATURE_COLUMNS = ["site_code", "facility_name", "county", "lon", "lat", *G.LAYERS, "site_id", *G.SITE_ATTRIBUTES]
PC_COLUMNS = [f"pc{i}" for i in range(1, 11)]


def _facilities(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.clean_geocodes(table(spark, base_dir, "facility_geocodes"))


def _box(facilities: DataFrame, pad: float = 1.0) -> dict | None:
    row = G.extent(facilities, pad).first()
    return None if row is None or row["min_lon"] is None else row.asDict()


def _cells(spark: SparkSession, base_dir: str, box: dict | None = None) -> DataFrame:
    tiles = table(spark, base_dir, "raster_tiles")
    if box is not None:
        tiles = G.tiles_touching(tiles, box)
    return G.grid_cells(tiles)


def clean_geocodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _facilities(spark, base_dir)


def region_extent(spark: SparkSession, base_dir: str, pad: float = 1.0) -> DataFrame:
    return G.extent(_facilities(spark, base_dir), pad)


def grid_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cells(spark, base_dir)


def crop_cells(spark: SparkSession, base_dir: str, pad: float = 1.0) -> DataFrame:
    box = _box(_facilities(spark, base_dir), pad)
    cols = ["tile_id", "pixel", "layer", "lon", "lat", "value"]
    if box is None:
        return _cells(spark, base_dir).select(*cols).limit(0)
    return G.crop(_cells(spark, base_dir, box), box).select(*cols)


def catchment_cell_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    facilities = materialize(_facilities(spark, base_dir))
    sizes = G.cell_sizes(table(spark, base_dir, "raster_tiles"))
    box = _box(facilities, 1.0 + max((max(s) for s in sizes.values()), default=0.0))
    cells = _cells(spark, base_dir, box)
    if box is not None:
        cells = G.crop(cells, box)
    return G.catchment_pairs(facilities, cells, sizes)


def zonal_layer_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.catchment_stats(materialize(_facilities(spark, base_dir)), table(spark, base_dir, "raster_tiles"))


def nearest_exposure_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.nearest_sites(_facilities(spark, base_dir), table(spark, base_dir, "exposure_sites"))


def catchment_features(spark: SparkSession, base_dir: str, facilities: DataFrame | None = None) -> DataFrame:
    """One row per located facility (default: all geocoded ones): 33 layer statistics and the nearest site's attributes."""
    facilities = materialize(_facilities(spark, base_dir) if facilities is None else facilities)
    wide = G.widen_layers(G.catchment_stats(facilities, table(spark, base_dir, "raster_tiles")))
    nearest = G.nearest_sites(facilities, table(spark, base_dir, "exposure_sites")).drop("distance_deg")
    return facilities.join(wide, "site_code", "left").join(nearest, "site_code", "left").select(*FEATURE_COLUMNS)


def build_catchment_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and publish the facility feature table; returns the published rows."""
    out = run_folder(spark, "facility_features")
    catchment_features(spark, base_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def export_facility_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the facility features as a headed CSV folder and as JSON Lines with nulls kept."""
    features = materialize(catchment_features(spark, base_dir).orderBy("site_code"))
    features.write.mode("errorifexists").option("header", True).csv(run_folder(spark, "facility_catalog_csv"))
    features.write.mode("errorifexists").option("ignoreNullFields", False).json(run_folder(spark, "facility_catalog_json"))
    return features


def population_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.population_shares(catchment_features(spark, base_dir))


def _active(spark: SparkSession, base_dir: str, records: DataFrame | None = None, features: DataFrame | None = None) -> DataFrame:
    """Features of the facilities named by at least one clean record; what is at hand need not be made again."""
    records = clean(spark, base_dir) if records is None else records
    counts = materialize(records.groupBy("facility_name").agg(F.count("*").alias("records")))
    features = catchment_features(spark, base_dir) if features is None else features
    return features.join(broadcast_if_small(counts), "facility_name", "inner")


def active_facilities(spark: SparkSession, base_dir: str) -> DataFrame:
    return _active(spark, base_dir).select("site_code", "facility_name", F.col("records").cast("bigint"))


def _pca_input(spark: SparkSession, base_dir: str, *at_hand: DataFrame) -> DataFrame:
    """Active facility features with the sex-age counts replaced by their shares of population."""
    active = _active(spark, base_dir, *at_hand)
    shares = {g: F.when(F.col("pop") != 0, F.col(g) / F.col("pop")) for g in G.SEX_AGE_LAYERS}
    return materialize(active.drop("records").withColumns(shares))


def _kept_columns(frame: DataFrame) -> tuple[DataFrame, list[str]]:
    report = pca.constant_columns(frame, pca.numeric_candidates(frame))
    kept = [r["column_name"] for r in report.filter(~F.col("dropped")).collect()]
    order = pca.numeric_candidates(frame)
    return report, [c for c in order if c in kept]


def drop_constant_features(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = _pca_input(spark, base_dir)
    return pca.constant_columns(frame, pca.numeric_candidates(frame))


def _standardized(spark: SparkSession, base_dir: str, *at_hand: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    frame = _pca_input(spark, base_dir, *at_hand)
    _, cols = _kept_columns(frame)
    return frame, materialize(pca.standardize(frame, cols)), cols


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    _, z, cols = _standardized(spark, base_dir)
    long = z.select("site_code", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("z")) for c in cols
    ])).alias("p"))
    return long.select("site_code", "p.column_name", "p.z")


def component_table(spark: SparkSession, base_dir: str, *at_hand: DataFrame) -> DataFrame:
    """Components of every active facility, from the clean records and facility features where they are at hand."""
    frame, z, cols = _standardized(spark, base_dir, *at_hand)
    loadings, _, _ = pca.fit_components(z, cols, 10)
    scores = pca.component_scores(z, cols, loadings, 10)
    ident = frame.select("site_code", "facility_name", "lon", "lat")
    return ident.join(scores, "site_code", "inner").select("site_code", "facility_name", "lon", "lat", *PC_COLUMNS)


def facility_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return component_table(spark, base_dir)


def pca_explained_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    _, z, cols = _standardized(spark, base_dir)
    _, eig, _ = pca.fit_components(z, cols, None)
    total = sum(eig) if eig else 0.0
    rows, cum = [], 0.0
    for j, e in enumerate(eig, start=1):
        share = e / total if total else None
        cum += share or 0.0
        rows.append((j, float(e), share, cum))
    return spark.createDataFrame(rows, "component int, eigenvalue double, share double, cumulative double")


def attach_facility_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean records left-joined on exact facility name to the facility components."""
    comps = materialize(component_table(spark, base_dir))
    records = clean(spark, base_dir).select("record_id", "facility_name")
    return records.join(broadcast_if_small(comps.drop("lon", "lat")), "facility_name", "left").select(
        "record_id", "facility_name", "site_code", *PC_COLUMNS
    )
