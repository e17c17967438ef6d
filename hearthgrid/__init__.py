"""hearthgrid: fleet-scale analytics over smart-home digital twins on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function over many
homes at once. Homes are keyed by ``(tenant_id, home_id)`` everywhere,
because home IDs repeat across tenants.

Python functions that run in tasks travel with the job by value, so
executors do not need this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HK = ("tenant_id", "home_id")

__all__ = ["HK"]
