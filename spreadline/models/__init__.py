"""Models fitted on quotes and opportunities. Features, fitting and scoring all run on Spark."""
