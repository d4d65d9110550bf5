from clipyard.cli import main

main()
