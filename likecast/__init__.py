"""likecast: engagement analytics and like prediction for social-post feeds, on Spark DataFrames."""
