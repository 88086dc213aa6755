"""Models trained on payment history."""
