from tripdemand.cli import main

main()
