"""Vehicle counting from camera frames: feed publishing, detection and the traffic dashboard."""
