"""quiver: follower-graph analytics on Apache Spark.

A *quiver* is a directed multigraph.  This package answers questions about
a "who follows whom" graph -- follower counts, reciprocity, reachability,
rank, directed triangles and the event log that builds the graph -- as
Spark DataFrame plans, so that the same code runs on a laptop and on a
cluster reading the full edge table.

Sub-packages:

* ``sources``   -- readers for the typed tables and the raw text edge lists
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- DataFrame-to-DataFrame graph and event operators
* ``sinks``     -- text and CSV writers
* ``plans``     -- end-to-end batch jobs (input folder to output folder)
* ``streaming`` -- Structured Streaming jobs over the event log and file drops
"""

__version__ = "0.1.0"
