"""The days-outstanding report: export joins, recovery of missing links, and the jobs that write it."""
