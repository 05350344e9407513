"""Models trained on the tracker's own data. Training is deterministic."""
