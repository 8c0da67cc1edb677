"""Rimecast: freezing predictions for fleets of buildings, from indoor sensors and outdoor weather, on Spark."""

import sys

from pyspark import cloudpickle

from rimecast.settings import DEFAULTS, Settings, TreeSettings

__all__ = ["DEFAULTS", "Settings", "TreeSettings"]

# Pickle Python helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
