"""What every job needs from the cluster: a session, output and scratch folders, and size checks."""
