"""tessera: raster analytics on Spark DataFrames.

Satellite scenes arrive as tables of tile windows (one row per window, one tile
struct per band), label polygons as GeoJSON features and field sites as points or
small polygons.  The package turns them into per-pixel training sets, classifies
or clusters pixels with Spark ML, resamples and mosaics scenes, and writes
GeoTIFF files, chips and thumbnails, all with Spark's public DataFrame API.

Sub-packages:

* ``tessera.functions`` -- column expressions: tiles, coordinate systems, geometry.
* ``tessera.operators`` -- DataFrame operators: windows and cells, spatial joins,
  resampling, statistics, catalog logic, machine learning stages.
* ``tessera.sources`` -- readers and writers: tables, GeoTIFF, GeoJSON, PNG.
* ``tessera.plans`` -- end-to-end jobs that read a folder of tables.
* ``tessera.streaming`` -- the incremental tile ingest.
"""

__version__ = "0.1.0"
