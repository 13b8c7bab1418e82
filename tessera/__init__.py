"""tessera: citation-graph analytics and vote classification as Spark jobs.

Two families of work live here:

* citation graphs: tagged bibliography dumps are split into records, parsed
  into papers and citation edges, measured (degrees, distributions) and
  ranked with a weighted PageRank;
* tabular classification: roll-call ballots are validated, dummy-coded and
  classified with exact k-nearest-neighbours and gain-ratio decision trees,
  then evaluated, cross-validated and tuned.

Every operator takes and returns Spark DataFrames; the heavy lifting is
expressed with the DataFrame API so Catalyst plans it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
