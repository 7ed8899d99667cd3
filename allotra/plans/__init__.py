"""End-to-end pipelines that compose operators to turn raw inputs into output tables."""
