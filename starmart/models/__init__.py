"""Decision-support models built on the star schema. Each is trained with Spark on its full training set."""
