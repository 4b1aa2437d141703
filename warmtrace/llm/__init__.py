"""Text corpus preprocessing for language model training. See this package's README."""
