"""Models trained on trip data: demand forecasts, trip duration, fares and zone clusters."""
