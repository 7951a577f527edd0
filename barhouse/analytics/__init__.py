"""What analysts ask of the warehouse and the tick feed: returns, volumes, indicators and rates."""
