"""Training and scoring for models built on trips, orders and reviews."""
