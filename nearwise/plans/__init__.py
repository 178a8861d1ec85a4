"""Distributed execution strategies: size-checked broadcasts, tiling of skewed groups, and checkpointing."""
