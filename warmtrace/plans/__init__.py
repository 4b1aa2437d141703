"""Climate pipelines: transformations composed from operators, and the stages that write their output tables."""
