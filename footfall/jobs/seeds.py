"""Load the province, district and spot lookup tables from seed files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.transform import invalidate_marts, transform
from footfall.session import run_concurrently
from footfall.sources.inputs import Inputs
from footfall.sources.seeds import HEADERS, read_seed
from footfall.storage.warehouse import Warehouse


def read_seeds(spark: SparkSession, seed_dir: str) -> dict[str, DataFrame]:
    """Read the three seed files into a dict keyed by lookup name. All headers are validated before any load."""
    return dict(
        zip(
            HEADERS,
            run_concurrently(
                spark,
                *(partial(read_seed, spark, seed_dir, lookup) for lookup in HEADERS)
            ),
        )
    )


def load_seeds(warehouse: Warehouse, seed_dir: str) -> None:
    """Create or replace the lookup tables from ``provinces.csv``, ``districts.csv`` and ``spots.csv``."""
    warehouse.replace_lookups(**read_seeds(warehouse.spark, seed_dir))


def reseed_and_transform(
    warehouse: Warehouse,
    lookups: Mapping[str, DataFrame],
    raw_inputs: Inputs | None = None,
) -> None:
    """Replace the lookups and run the transform, refreshing the dimension and marts but not loaded fact days.

    ``raw_inputs`` supplies the raw weather and visitor tables when they are stored outside the warehouse.
    """
    invalidate_marts(warehouse)
    warehouse.replace_lookups(**lookups)
    transform(
        warehouse,
        (
            warehouse.with_lookups(raw_inputs.weather, raw_inputs.visits)
            if raw_inputs
            else None
        ),
    )
