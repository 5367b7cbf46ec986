"""Plans that compose the pipeline components into a single deployment."""
