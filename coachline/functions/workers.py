"""Ship worker-side Python code with the job.

Functions run by ``applyInPandas`` and ``applyInPandasWithState`` are
pickled by value, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys


def ship_with_job(module_name: str) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
