"""Quality filtering with threshold rules learned from labelled documents."""
