"""Make Python code that runs inside tasks self-contained.

Functions handed to ``mapInArrow`` or pandas UDFs are pickled by reference to
their module by default, which requires the package on every executor's
path. Registering the package for pickling by value ships the code with the
task instead, so a job runs the same whether or not the package is installed
on the executors.
"""

from __future__ import annotations

import sys

_done = False


def ship_package() -> None:
    global _done
    if _done:
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["offerlens"])
    _done = True
