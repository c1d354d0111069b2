SELECT * FROM feed_silver
