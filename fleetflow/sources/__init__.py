"""Feed schemas, readers and the state-table writer."""
