"""Ships the Python code that runs inside tasks together with the task.

Functions of the modules registered here are serialised by value, so executors
run them without having this package installed; on a cluster where it is
installed (or shipped with ``--py-files``) nothing changes.
"""

from __future__ import annotations

import types

from pyspark import cloudpickle


def ship_with_tasks(module: types.ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
