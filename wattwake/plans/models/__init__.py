"""Statistical and machine learning models of engines and batteries."""
