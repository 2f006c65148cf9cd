"""coachline: bus-station analytics and bulk trip operations on Spark DataFrames.

Every operator is a function from DataFrames to DataFrames.  Jobs that write
snapshots live in :mod:`coachline.plans`, stream jobs in
:mod:`coachline.streaming`.
"""

__version__ = "0.1.0"
