"""cellflow: mobile-network analytics on Spark.

From a radio cell catalog and position traces of phones, taxis, buses and
trucks, cellflow selects the cells inside a city region, attaches every
position fix to the nearest cells that cover it, detects handovers, counts
users and handovers per cell and hour, and produces map-ready layers.

Every step is a DataFrame transformation built from Spark's own expressions:

* ``cellflow.sources``   - typed, validated readers for the catalog and traces
* ``cellflow.functions`` - column expressions: distance, bearing, geofence, parsing
* ``cellflow.operators`` - coverage join, top-k attachment, load, mobility, layers
* ``cellflow.plans``     - end-to-end jobs over a folder of input tables
* ``cellflow.streaming`` - Structured Streaming versions of validation and counts
"""

__version__ = "0.1.0"
