"""Models trained on bar data: isolation forests, an event classifier and peer groups."""
