"""Full-history reports on sales, reviews, car models and customers."""
