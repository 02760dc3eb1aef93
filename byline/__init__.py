"""Editor analytics on Spark.

Cleans monthly article exports, builds per-editor metrics (reach, efficiency,
consistency, originality and topic diversity), scores editors from 0 to 100,
segments them with outlier-resistant scaling, k-means and PCA, and produces
rankings, model diagnostics and segment reports. Every step is a
``DataFrame -> DataFrame`` operator so it can run on a cluster of any size.
"""

from byline.config import Settings

__all__ = ["Settings"]
