"""revlens: Spark-native analytics for app-store reviews.

The package turns landed store payloads into a cleaned review stage, scores
sentiment, assigns business themes, extracts TF-IDF keywords per group, loads
a small warehouse and derives comparisons, trends, drivers, pain points and
recommendations. Every operator takes and returns Spark DataFrames or
Columns; nothing collects review rows to the Spark driver.
"""

__version__ = "0.1.0"
