"""stillwater: nuisance-signal cleaning and strategy comparison for resting-state
imaging studies, expressed as Spark DataFrame jobs.

A study arrives as a file listing, delivered text files (confound tables, JSON
sidecars), decoded image headers and frames, strategy documents and a region
distance matrix.  The jobs in this package catalogue the study, build nuisance
designs from declarative strategies, clean voxel series, reduce them to region
connectivity and score every strategy by how much motion artifact remains.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
