"""DataFrame-to-DataFrame operators: state table, counts, occupancy, snapshots, reconciliation."""
